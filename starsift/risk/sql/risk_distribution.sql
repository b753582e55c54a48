SELECT 'signal_level' AS breakdown, signal_level AS band,
    list_position(['HIGH', 'MEDIUM', 'LOW', 'NONE'], signal_level) AS band_order, count(*) AS reviews,
    (2 * sum(round(weighted_risk_score * 1e4)::BIGINT) + count(weighted_risk_score))
        // nullif(2 * count(weighted_risk_score), 0) / 10000 AS avg_score
FROM risk_consolidation GROUP BY signal_level
UNION ALL
SELECT 'investigation_priority' AS breakdown, investigation_priority AS band,
    list_position(['P1', 'P2', 'P3', 'NONE'], investigation_priority) AS band_order, count(*) AS reviews,
    (2 * sum(round(weighted_risk_score * 1e4)::BIGINT) + count(weighted_risk_score))
        // nullif(2 * count(weighted_risk_score), 0) / 10000 AS avg_score
FROM risk_consolidation GROUP BY investigation_priority
