CASE WHEN year IS NOT NULL AND mileage IS NOT NULL AND vol_engine IS NOT NULL THEN greatest(2000, floor(
    0.5 + (6000 + 22 * vol_engine::DOUBLE)
    * CASE fuel
        WHEN 'Diesel' THEN 1.15 WHEN 'Hybrid' THEN 1.35 WHEN 'Electric' THEN 1.5
        WHEN 'LPG' THEN 0.9 WHEN 'CNG' THEN 0.85 ELSE 1
    END::DOUBLE
    * pow(0.92::DOUBLE, greatest(0, 2024 - year::DOUBLE))
    * greatest(0.25, 1 - mileage::DOUBLE / 400000)
)) END
