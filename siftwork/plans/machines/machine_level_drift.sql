WITH texts AS (
    SELECT has_detections, column_name, level
    FROM machines UNPIVOT INCLUDE NULLS (
        level FOR column_name IN (
            product_name, engine_version, app_version, av_sig_version, platform, processor, os_ver, os_branch,
            os_edition, smart_screen, form_factor, chassis_type, disk_type, activation_channel, flight_ring,
            processor_class, battery_type, pua_mode
        )
    )
)
SELECT column_name, level, count(has_detections) AS n_train, count(*) - count(has_detections) AS n_test,
       CASE WHEN n_test = 0 THEN 'train_only' WHEN n_train = 0 THEN 'test_only' ELSE 'both' END AS side,
       n_train / (SELECT nullif(count(has_detections), 0) FROM machines) AS train_share,
       n_test / (SELECT nullif(count(*) - count(has_detections), 0) FROM machines) AS test_share
FROM texts
WHERE level IS NOT NULL
GROUP BY column_name, level
