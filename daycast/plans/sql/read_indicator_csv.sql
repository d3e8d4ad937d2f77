SELECT line_id, f[1] AS country, try_cast(f[4] AS DOUBLE) AS gdp_pc
FROM csv_records
WHERE delivery = 'gdp' AND len(f) = 4 AND f[1] IS NOT NULL AND f[3] SIMILAR TO '0*2020'
  AND (f[4] IS NULL OR f[4] SIMILAR TO '-?\d+(\.\d+)?' AND isfinite(gdp_pc))
