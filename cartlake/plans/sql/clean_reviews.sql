SELECT * FROM parsed_reviews
