-- Years, age groups and tenure relative to age.
SELECT
    sk_id_curr,
    days_birth / 365 AS year_birth,
    days_registration / 365 AS year_registration,
    days_id_publish / 365 AS year_id_publish,
    days_employed / 365 AS year_employed,
    pow(year_birth, 2) AS year_birth_2,
    pow(year_registration, 2) AS year_registration_2,
    pow(year_id_publish, 2) AS year_id_publish_2,
    pow(year_employed, 2) AS year_employed_2,
    trunc(age)::BIGINT AS age_int,
    abs(floor(year_birth))::BIGINT AS age_years,
    CASE WHEN age > 0 THEN least(greatest(ceil(age / 10) - 1, 1), 6) END::INTEGER AS age_range,
    year_birth - own_car_age AS days_birth_365_own_car_age,
    days_employed / nullif(days_birth, 0) AS employed_to_birth_ratio,
    employed_to_birth_ratio AS days_employed_percent,
    employed_to_birth_ratio AS employed_birth_waru,
    days_in_job / nullif(days_birth, 0) AS days_employed_perc,
    days_employed_perc AS employment_ratio,
    days_employed - days_birth AS credit_history_length,
    credit_history_length / nullif(days_birth, 0) AS credit_history_length_ratio,
    days_birth - days_employed AS employed_birth_mainas,
    (days_birth - days_in_job) / 365 AS employment_start_age,
    days_registration / nullif(days_birth, 0) AS registration_birth,
    days_id_publish / nullif(days_birth, 0) AS id_publish_birth,
    (days_registration - days_id_publish) / 365 AS id_publish_registration_hiku,
    year_registration * year_id_publish AS id_publish_registration_kake
FROM (
    SELECT
        *, nullif(days_employed, 365243) AS days_in_job, -days_birth / 365 AS age
    FROM loan_applications
)
