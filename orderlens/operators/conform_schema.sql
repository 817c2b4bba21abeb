-- Customer change rows in the customer table's schema, defaults for omitted columns.
SELECT new_customer_id AS customer_id, customer_name, is_active, customer_address,
       TIMESTAMP '2026-01-02 00:00:00' AS updated_at, CAST(NULL AS BIGINT) AS updated_by,
       TIMESTAMP '2026-01-02 00:00:00' AS created_at, CAST(NULL AS BIGINT) AS created_by
FROM customer_updates
