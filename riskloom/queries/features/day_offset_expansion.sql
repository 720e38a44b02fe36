-- Magnitudes, ratios, differences and statistics of the day offsets without their sentinels.
SELECT
    sk_id_curr,
    abs(birth) AS days_birth_abs,
    abs(employed) AS days_employed_abs,
    abs(registration) AS days_registration_abs,
    abs(id_publish) AS days_id_publish_abs,
    abs(last_phone_change) AS days_last_phone_change_abs,
    birth / nullif(birth, 0) AS days_birth_to_birth_ratio,
    employed / nullif(birth, 0) AS days_employed_to_birth_ratio,
    registration / nullif(birth, 0) AS days_registration_to_birth_ratio,
    id_publish / nullif(birth, 0) AS days_id_publish_to_birth_ratio,
    last_phone_change / nullif(birth, 0) AS days_last_phone_change_to_birth_ratio,
    birth - employed AS days_birth_minus_days_employed,
    birth - registration AS days_birth_minus_days_registration,
    birth - id_publish AS days_birth_minus_days_id_publish,
    birth - last_phone_change AS days_birth_minus_days_last_phone_change,
    employed - registration AS days_employed_minus_days_registration,
    employed - id_publish AS days_employed_minus_days_id_publish,
    employed - last_phone_change AS days_employed_minus_days_last_phone_change,
    registration - id_publish AS days_registration_minus_days_id_publish,
    registration - last_phone_change AS days_registration_minus_days_last_phone_change,
    id_publish - last_phone_change AS days_id_publish_minus_days_last_phone_change,
    floor(abs(last_phone_change) / 365)::BIGINT AS phone_change_year,
    last_phone_change - registration AS registration_to_phone_change,
    last_phone_change - id_publish AS id_publish_to_phone_change,
    list_avg(offsets) AS days_mean,
    list_stddev_samp(offsets) AS days_std,
    list_min(offsets) AS days_min,
    list_max(offsets) AS days_max
FROM (
    SELECT
        *, days_birth::DOUBLE AS birth, nullif(days_employed, 365243)::DOUBLE AS employed,
        days_registration AS registration, days_id_publish::DOUBLE AS id_publish,
        nullif(days_last_phone_change, 0) AS last_phone_change,
        [birth, employed, registration, id_publish, last_phone_change] AS offsets
    FROM loan_applications
)
