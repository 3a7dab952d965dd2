-- The size of each standard audit.
SELECT 'leaver_access' AS audit, count(*) AS row_count FROM detail WHERE is_leaver
UNION ALL SELECT 'dormant_access', count(*) FROM detail WHERE is_dormant
UNION ALL SELECT 'unused_applications', count(*) FROM unused_application
UNION ALL SELECT 'mover_access', count(*) FROM detail WHERE is_mover
UNION ALL SELECT 'entitlements_per_application', count(*) FROM applications
