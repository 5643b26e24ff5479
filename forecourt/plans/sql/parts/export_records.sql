WITH split AS (
    SELECT
        file_name,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){11}') AS shaped,
        [
            CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS cells
    FROM advert_lines
    WHERE line NOT IN ('', ',mark,model,generation_name,year,mileage,vol_engine,fuel,city,province,price')
),
nulled AS (
    SELECT file_name, shaped, [
        CASE WHEN cell NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN cell END
        FOR cell IN cells
    ] AS f
    FROM split
)
SELECT
    file_name, f[2] AS mark, f[3] AS model, f[4] AS generation_name,
    try_cast(try_cast(f[5] AS DOUBLE) AS BIGINT) AS year,
    try_cast(try_cast(f[6] AS DOUBLE) AS BIGINT) AS mileage,
    try_cast(try_cast(f[7] AS DOUBLE) AS BIGINT) AS vol_engine,
    f[8] AS fuel, f[9] AS city, f[10] AS province, try_cast(f[11] AS DOUBLE) AS price,
    shaped
    AND [] = [x FOR x IN [f[5], f[6], f[7], f[11]] IF NOT regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')]
    AND [] = [x FOR x IN f[5:7] IF try_cast(x AS DOUBLE) <> floor(try_cast(x AS DOUBLE))] AS well_formed
FROM nulled
