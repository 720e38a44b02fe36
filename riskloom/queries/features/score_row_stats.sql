-- Statistics of whichever external scores a row has.
SELECT
    sk_id_curr,
    list_avg(scores) AS ext_sources_mean,
    ext_sources_mean AS app_ext_source_mean,
    ext_sources_mean AS ext_source_mean,
    list_max(scores) AS app_ext_source_max,
    list_min(scores) AS app_ext_source_min,
    list_stddev_samp(scores) AS ext_sources_std,
    ext_sources_std AS app_ext_source_std,
    ext_sources_std AS ext_source_std,
    app_ext_source_max - ext_source_1 AS app_ext_source_max_1,
    app_ext_source_max - ext_source_2 AS app_ext_source_max_2,
    app_ext_source_max - ext_source_3 AS app_ext_source_max_3,
    app_ext_source_min - ext_source_1 AS app_ext_source_min_1,
    app_ext_source_min - ext_source_2 AS app_ext_source_min_2,
    app_ext_source_min - ext_source_3 AS app_ext_source_min_3
FROM (
    SELECT
        *, [ext_source_1, ext_source_2, ext_source_3] AS scores
    FROM loan_applications
)
