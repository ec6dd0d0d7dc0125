-- The counts of one full load on an empty warehouse.
SELECT CAST(1 AS BIGINT) AS batch_id, 'FULL' AS feed_name,
       CASE WHEN (SELECT COUNT(*) FROM classified WHERE reason IS NOT NULL) = 0 THEN 'SUCCESS'
            ELSE 'SUCCESS_WITH_ERRORS' END AS status,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM l) AS lines_read,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM fact) AS lines_inserted,
       CAST(0 AS BIGINT) AS lines_updated,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM classified WHERE reason IS NOT NULL) AS lines_rejected,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM valid WHERE kept_rank > 1) AS lines_collapsed,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM classified WHERE reason IS NOT NULL) AS error_count
