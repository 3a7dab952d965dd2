-- Each person's last record.
SELECT * EXCLUDE (changed_at) FROM final_person
