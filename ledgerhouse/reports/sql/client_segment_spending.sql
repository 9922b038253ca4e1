WITH spending AS (
    SELECT
        coalesce(sex, 'unknown') AS sex,
        (strftime(day, '%Y%m%d')::INT - strftime(date_of_birth, '%Y%m%d')::INT) // 10000 AS age,
        CASE
            WHEN age >= 65 THEN '65+' WHEN age >= 45 THEN '45-64' WHEN age >= 25 THEN '25-44'
            WHEN age < 25 THEN 'under 25' ELSE 'unknown'
        END AS age_band,
        coalesce(k_symbol, '') AS purpose,
        cents
    FROM dated_postings
    LEFT JOIN account_owners USING (account_id)
    WHERE type = 'VYDAJ' AND amount IS NOT NULL
)
SELECT
    sexes.sex, bands.age_band,
    count(*) AS withdrawals,
    sum(if(purpose = 'SIPO', cents, 0))::DOUBLE AS household,
    sum(if(purpose = 'POJISTNE', cents, 0))::DOUBLE AS insurance,
    sum(if(purpose = 'UVER', cents, 0))::DOUBLE AS loan_payment,
    sum(if(purpose IN ('SIPO', 'POJISTNE', 'UVER'), 0, cents))::DOUBLE AS other
FROM spending, unnest([spending.sex, 'all']) AS sexes (sex), unnest([spending.age_band, 'all']) AS bands (age_band)
GROUP BY ALL
