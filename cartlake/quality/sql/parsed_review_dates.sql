SELECT review_id, review_date AS raw_review_date, {time review_date} AS review_date FROM raw_reviews
