-- Mean of each transaction's amount and the 30 before it for the same customer.
WITH t AS (SELECT * FROM account_transactions
           QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT transaction_id, customer_id, transaction_date, amount,
       avg(amount) OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id
                         ROWS BETWEEN 30 PRECEDING AND CURRENT ROW)::DOUBLE AS rolling_avg_amount
FROM t
