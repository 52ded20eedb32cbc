WITH profiles AS (
    SELECT DISTINCT user_id, first_name, last_name, address, city, state, zip, country, username, birth_date
    FROM user_profiles
    WHERE first_name IS NOT NULL
      AND last_name IS NOT NULL
      AND address IS NOT NULL
      AND city IS NOT NULL
      AND state IS NOT NULL
      AND zip IS NOT NULL
      AND country IS NOT NULL
      AND username IS NOT NULL
      AND birth_date IS NOT NULL
)
SELECT * FROM profiles
