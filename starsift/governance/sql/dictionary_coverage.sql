SELECT layer, count(*) AS physical_columns, count(*) FILTER (has_entry) AS documented,
    (2000 * documented + count(*)) // nullif(2 * count(*), 0) / 10 AS documented_pct,
    coalesce(list(physical_name ORDER BY physical_name) FILTER (has_entry IS NOT TRUE), []) AS undocumented
FROM (SELECT *, physical_name IN (SELECT physical_name FROM data_dictionary) AS has_entry FROM physical_columns)
GROUP BY layer
