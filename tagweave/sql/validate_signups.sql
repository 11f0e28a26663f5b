WITH checks AS (
    SELECT seq, list_filter([
        CASE WHEN trim(username, ' ') = '' THEN 'name_blank' WHEN length(username) < 3 THEN 'name_short' END,
        CASE WHEN NOT coalesce(regexp_matches(email, '\S+@\S+\.\S+'), false) THEN 'email_format' END,
        CASE WHEN length(password) < 6 THEN 'password_short'
             WHEN password IS DISTINCT FROM password_confirm THEN 'password_mismatch' END,
        CASE WHEN birth_date IS NULL THEN 'birth_missing'
             WHEN year(CAST(ts AS DATE)) - year(birth_date)
                  - CASE WHEN (month(CAST(ts AS DATE)), day(CAST(ts AS DATE))) < (month(birth_date), day(birth_date)) THEN 1 ELSE 0 END
                  < 18 THEN 'under_18' END,
        CASE WHEN sex IS NULL OR sex = '' THEN 'sex_missing' END
    ], lambda x: x IS NOT NULL) AS errors
    FROM signup_requests
)
SELECT seq, len(errors) = 0 AS valid, errors FROM checks
