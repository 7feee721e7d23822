SELECT DISTINCT change_id, load_no, published_at, dr_no, status FROM incident_feed
