WITH entities AS (
    SELECT entity, if(isfinite(gdp_pc), gdp_pc, NULL) AS gdp FROM country_gdp WHERE gdp_year = 2020
),
computed AS (
    SELECT entity, quantile_cont(gdp, [0.25, 0.5, 0.75]) OVER () AS edges,
           (edges[1] < gdp)::INT + (edges[2] < gdp)::INT + (edges[3] < gdp)::INT AS tier
    FROM entities
),
patches AS (
    SELECT country, coalesce(manual_tier, tier) AS patch, if(manual_tier IS NULL, 'alias', 'manual') AS origin
    FROM country_overrides LEFT JOIN computed ON alias_of = entity
    WHERE patch IS NOT NULL
)
SELECT coalesce(country, entity) AS country, coalesce(patch, tier) AS gdp_value,
       coalesce(origin, 'computed') AS origin
FROM computed FULL JOIN patches ON entity = patches.country
