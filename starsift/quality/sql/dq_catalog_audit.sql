SELECT rule_id,
    [fault FOR fault IN [
        if(regexp_full_match(rule_id, 'DQ-[A-Z]{2}-\d{3}'), NULL, 'BAD_ID'),
        if(lower(trim(layer, ' ')) IN ('bronze', 'silver'), NULL, 'BAD_LAYER'),
        if(kind IN ('TABLE_NOT_EMPTY', 'CONDITION', 'UNIQUENESS'), NULL, 'BAD_TYPE'),
        if(lower(trim(dq_dimension, ' '))
            IN ('completitud', 'unicidad', 'validez', 'trazabilidad', 'consistencia', 'actualidad', 'integridad'),
            NULL, 'BAD_DIMENSION'),
        if(lower(trim(criticality, ' ')) IN ('alta', 'media', 'baja'), NULL, 'BAD_CRITICALITY'),
        if(threshold_pct BETWEEN 0 AND 100, NULL, 'BAD_THRESHOLD'),
        if(kind = 'CONDITION' AND coalesce(trim(predicate_sql, ' '), '') = '', 'NO_PREDICATE', NULL),
        if(kind = 'UNIQUENESS' AND coalesce(target_column, '*') = '*', 'NO_COLUMN', NULL)
    ] IF fault IS NOT NULL] AS faults,
    len(faults) = 0 AS is_valid
FROM (SELECT *, upper(trim(rule_type, ' ')) AS kind FROM dq_rules)
