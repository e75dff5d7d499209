WITH numbers AS (
    SELECT has_detections, column_name, CASE WHEN isfinite(raw) THEN raw END AS value
    FROM machines UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (
            is_beta, s_mode, threshold_opt_in, is_protected, is_gamer, av_products_installed, default_browser_code,
            country_code, language_code, ui_locale_code, os_build, os_build_number, core_count, ram_mb,
            resolution_horizontal, resolution_vertical, disk_mb, screen_inches
        )
    )
), texts AS (
    SELECT has_detections, column_name, level
    FROM machines UNPIVOT INCLUDE NULLS (
        level FOR column_name IN (
            product_name, engine_version, app_version, av_sig_version, platform, processor, os_ver, os_branch,
            os_edition, smart_screen, form_factor, chassis_type, disk_type, activation_channel, flight_ring,
            processor_class, battery_type, pua_mode
        )
    )
), counted AS (
    SELECT column_name, 'text' AS kind, level, level IS NOT NULL AS present, count(*) AS n FROM texts GROUP BY ALL
    UNION ALL BY NAME
    SELECT column_name, 'number' AS kind, value, value IS NOT NULL AS present, count(*) AS n FROM numbers GROUP BY ALL
)
SELECT column_name, kind,
       coalesce(sum(n) FILTER (NOT present), 0) / sum(n) AS missing_share,
       count(*) FILTER (present) AS n_distinct,
       first(level ORDER BY n DESC, level) FILTER (present) AS top_text,
       first(value ORDER BY n DESC, value) FILTER (present) AS top_number,
       coalesce(max(n) FILTER (present), 0) AS top_count,
       CASE WHEN missing_share > 0.7 THEN 'mostly_missing' WHEN n_distinct = 1 THEN 'constant' ELSE 'keep' END
           AS verdict
FROM counted
GROUP BY column_name, kind
