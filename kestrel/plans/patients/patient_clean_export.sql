-- Admission cleaning: dedup, plain-decimal bmi, range nulling, exact medians, modes, gender code, valid labels.
WITH d AS (SELECT DISTINCT * FROM patient_admissions),
c AS (
  SELECT patient_id, admission_date, department, insurance_type,
         CASE WHEN age BETWEEN 0 AND 120 THEN age END AS age,
         gender,
         CASE WHEN b BETWEEN 10 AND 60 THEN b END AS bmi,
         CASE WHEN length_of_stay_days BETWEEN 0 AND 60 THEN length_of_stay_days END AS length_of_stay_days,
         num_prev_admissions, hba1c, readmitted_30d
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(bmi), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       THEN CAST(trim(bmi) AS DOUBLE) END AS b FROM d)
), st AS (
  SELECT median(age) AS m_age, median(bmi) AS m_bmi, median(length_of_stay_days) AS m_los, median(hba1c) AS m_hba1c,
         (SELECT department FROM c WHERE department IS NOT NULL GROUP BY department ORDER BY count(*) DESC, department LIMIT 1) AS m_dep,
         (SELECT insurance_type FROM c WHERE insurance_type IS NOT NULL GROUP BY insurance_type ORDER BY count(*) DESC, insurance_type LIMIT 1) AS m_ins
  FROM c
)
SELECT patient_id, admission_date, coalesce(department, m_dep) AS department, coalesce(insurance_type, m_ins) AS insurance_type,
       coalesce(age, m_age) AS age,
       CAST(CASE upper(substr(trim(gender), 1, 1)) WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE -1 END AS INTEGER) AS gender,
       coalesce(bmi, m_bmi) AS bmi, coalesce(length_of_stay_days, m_los) AS length_of_stay_days,
       num_prev_admissions, coalesce(hba1c, m_hba1c) AS hba1c, readmitted_30d
FROM c, st WHERE readmitted_30d IN (0, 1)
