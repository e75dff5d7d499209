WITH numbers AS (
    SELECT has_detections, column_name, CASE WHEN isfinite(raw) THEN raw END AS value
    FROM machines UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (
            is_beta, s_mode, threshold_opt_in, is_protected, is_gamer, av_products_installed, default_browser_code,
            country_code, language_code, ui_locale_code, os_build, os_build_number, core_count, ram_mb,
            resolution_horizontal, resolution_vertical, disk_mb, screen_inches
        )
    )
)
SELECT CASE WHEN has_detections IS NULL THEN 'test' ELSE 'train' END AS dataset, column_name,
       count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
       max(value) AS max_value
FROM numbers
GROUP BY ALL
