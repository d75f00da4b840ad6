-- uses: site_fields
SELECT * EXCLUDE (kind) FROM site_fields WHERE kind = 'ok'
