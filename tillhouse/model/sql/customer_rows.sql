SELECT source_row_id, extract_date, read_id(customer_id) AS id,
       source_row_id = min(source_row_id) OVER (PARTITION BY id) AS is_first,
       source_row_id = min(source_row_id) OVER (PARTITION BY id, extract_date) AS is_first_in_extract,
       if(born BETWEEN 1900 AND 2026, '', 'invalid birth_year;') AS faults,
       CASE WHEN said_gender IN ('m', 'male') THEN 'Male'
            WHEN said_gender IN ('f', 'female') THEN 'Female'
            WHEN said_gender = 'other' THEN 'Other'
            ELSE 'Unknown' END AS gender,
       try_cast(born AS INTEGER) AS birth_year,
       CASE WHEN born >= 2011 THEN 'Under 18' WHEN born >= 1997 THEN '18-29' WHEN born >= 1981 THEN '30-45'
            WHEN born >= 1961 THEN '46-65' ELSE '65+' END AS age_group,
       if(tier IN ('bronze', 'silver', 'gold', 'platinum'), upper(tier[1]) || tier[2:], 'None') AS membership_type,
       coalesce(read_text(city), 'Unknown') AS city,
       if(regexp_full_match(read_text(email), '(?s).+@.+\..+'), read_text(email), 'Unknown') AS email,
       coalesce(day_key(read_date(join_date)), 0) AS join_date_key
FROM (
    SELECT *, read_integer(birth_year) AS born, lower(read_text(gender)) AS said_gender,
           lower(read_text(membership_type)) AS tier
    FROM raw_customers
)
