SELECT msg_key, count(*) AS n_estimated
FROM payment_messages WHERE msg_key IS NOT NULL
GROUP BY msg_key HAVING count(*) * 1000 >= (SELECT count(msg_key) FROM payment_messages)
