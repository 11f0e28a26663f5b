SELECT seq, email,
       CASE WHEN email IN (SELECT email FROM accounts) THEN 'exists'
            WHEN seq > min(seq) OVER (PARTITION BY email) THEN 'repeat'
            ELSE 'ok' END AS outcome
FROM signup_requests
