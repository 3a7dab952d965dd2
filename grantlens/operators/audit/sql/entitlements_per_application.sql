-- How many entitlements each application defines.
SELECT app_id, app_name, owner_department,
    (SELECT count(*) FROM entitlements WHERE app_id = applications.app_id) AS total_entitlements
FROM applications
