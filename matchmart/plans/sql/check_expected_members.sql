-- Required edition years missing from the mart edition dimension.
SELECT y.year FROM (VALUES (2014), (2018), (2022)) AS y(year)
WHERE y.year NOT IN (SELECT year FROM mart_dim_edition WHERE year IS NOT NULL)
