SELECT post_id, created_at, received_at, text, "user".location AS user_location FROM posts
