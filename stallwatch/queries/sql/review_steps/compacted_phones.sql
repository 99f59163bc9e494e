-- Each phone with and without its spaces.
SELECT crawl_id, phone, replace(phone, ' ', '') AS compact FROM place_docs
