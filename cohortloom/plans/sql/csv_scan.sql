-- uses: union_exports
SELECT * EXCLUDE (extra_fields) FROM union_exports
