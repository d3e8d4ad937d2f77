SELECT *
FROM assembled_features
WHERE gdp_value IS NOT NULL AND accepted_mean IS NOT NULL AND subscriber IS NOT NULL
