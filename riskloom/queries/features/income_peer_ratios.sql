-- Each income against the median of its income type and the mean of its organization type.
SELECT
    sk_id_curr,
    CASE WHEN name_income_type IS NOT NULL
        THEN amt_income_total / nullif(median(amt_income_total) OVER (PARTITION BY name_income_type), 0)
    END AS income_type_ratio,
    CASE WHEN organization_type IS NOT NULL
        THEN amt_income_total / nullif(avg(amt_income_total) OVER (PARTITION BY organization_type), 0)
    END AS income_to_organization_mean_ratio
FROM loan_applications
