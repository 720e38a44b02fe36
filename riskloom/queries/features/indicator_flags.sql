-- Flags that are 0 where their input is null.
SELECT
    sk_id_curr,
    if(def_30_cnt_social_circle >= 1, 1, 0) AS no_def_30l_circle,
    if(def_60_cnt_social_circle >= 1, 1, 0) AS no_def_60l_circle,
    if(obs_30_cnt_social_circle >= 1, 1, 0) AS no_obs_30l_circle,
    if(obs_60_cnt_social_circle >= 1, 1, 0) AS no_obs_60l_circle,
    if(amt_req_credit_bureau_hour >= 1, 1, 0) AS no_bureau_hour,
    if(amt_req_credit_bureau_mon >= 1, 1, 0) AS no_bureau_mon,
    if(amt_req_credit_bureau_qrt >= 1, 1, 0) AS no_bureau_qrt,
    if(amt_req_credit_bureau_year >= 1, 1, 0) AS no_bureau_year,
    if(amt_income_total = 0, 1, 0) AS no_income_flag,
    if(name_family_status = 'Married', 1, 0) AS name_family_status_married,
    if(name_family_status = 'Single / not married', 1, 0) AS name_family_status_single,
    if(name_education_type = 'Higher education', 1, 0) AS name_education_type_higher,
    days_employed IS NOT DISTINCT FROM 365243 AS days_employed_anomaly
FROM loan_applications
