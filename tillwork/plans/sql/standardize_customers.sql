SELECT tidy.*, tidy IS DISTINCT FROM stored AS changed
FROM (
    SELECT * REPLACE (
        if(regexp_full_match(customer_name, '[A-Za-z]+ [A-Za-z]+'),
           array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN split(customer_name, ' ')], ' '),
           customer_name) AS customer_name,
        lower(trim(email, ' ')) AS email,
        regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
        trim(city, ' ') AS city,
        upper(trim(state, ' ')) AS state)
    FROM shop_customers
) tidy
JOIN shop_customers stored USING (customer_id)
