WITH flagged AS (
    SELECT machine_identifier, has_detections, list_sort(list_distinct([
        'os_ver_' || if(os_ver IN ('10.0.0.0', '6.3.0.0', '6.1.1.0'), os_ver, 'others'),
        'chassis_type_' || if(
            chassis_type IN ('Notebook', 'Desktop', 'Laptop', 'Portable', 'AllinOne', 'MiniTower'),
            chassis_type, 'others'
        ),
        'smart_screen_' || if(
            smart_screen IN ('RequireAdmin', 'ExistsNotSet', 'Off', 'Warn', 'Prompt', 'Block'), smart_screen, 'others'
        ),
        'form_factor_' || if(
            form_factor IN ('Notebook', 'Desktop', 'Convertible', 'AllInOne', 'Detachable', 'PCOther', 'LargeTablet'),
            form_factor, 'others'
        ),
        'os_edition_' || if(
            os_edition IN ('Core', 'Professional', 'CoreSingleLanguage', 'CoreCountrySpecific'), os_edition, 'others'
        ),
        'flight_ring_' || if(flight_ring IN ('Retail', 'NOT_SET', 'Unknown'), flight_ring, 'others'),
        'product_name_' || product_name, 'platform_' || platform, 'processor_' || processor,
        'os_branch_' || os_branch, 'disk_type_' || disk_type, 'activation_channel_' || activation_channel
    ])) AS hot_levels
    FROM machines
)
SELECT machine_identifier, hot_levels,
       (SELECT count(DISTINCT flag) FROM (SELECT unnest(hot_levels) AS flag FROM flagged))::INTEGER AS n_flags,
       has_detections
FROM flagged
