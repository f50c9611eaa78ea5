-- Completed payments less completed refunds against the stored total.
WITH c AS (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
t AS (SELECT * FROM account_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
n AS (SELECT customer_id, sum(amount) AS net FROM t
      WHERE status = 'Completed' AND transaction_type IN ('Payment', 'Refund') GROUP BY customer_id)
SELECT c.customer_id, coalesce(n.net, 0)::DECIMAL(20,2) AS net_charges,
       c.total_charges AS stored_total_charges,
       (coalesce(n.net, 0) - c.total_charges)::DECIMAL(21,2) AS difference
FROM c LEFT JOIN n USING (customer_id)
