WITH files AS (
    SELECT file_name[:-9] AS symbol, regexp_split_to_array(content, '\r?\n') AS lines
    FROM cache_files WHERE ends_with(file_name, '_raw.csv')
), lines AS (
    SELECT symbol, generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS f FROM files
)
SELECT symbol, try_cast(f[1] AS DATE) AS ts, try_cast(f[2] AS DOUBLE) AS open, try_cast(f[3] AS DOUBLE) AS high,
       try_cast(f[4] AS DOUBLE) AS low, try_cast(f[5] AS DOUBLE) AS close, try_cast(f[6] AS BIGINT) AS volume
FROM lines
WHERE len(f) = 6 AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND ts IS NOT NULL
  AND list_bool_and([regexp_full_match(x, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?') FOR x IN f[2:5]])
  AND (f[6] = '' OR regexp_full_match(f[6], '[+-]?\d+') AND volume IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY symbol, f[1] ORDER BY line_no DESC) = 1
