unnest(['mark', 'model', 'fuel', 'province', 'age', 'mileage', 'vol_engine']) AS feature,
unnest([mark, model, fuel, province, age::TEXT, (mileage // 25000)::TEXT, (vol_engine // 250)::TEXT]) AS bucket
