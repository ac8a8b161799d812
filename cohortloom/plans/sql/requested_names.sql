-- uses: validate_requests
SELECT DISTINCT brand_name AS brand_id, brand_name FROM validate_requests WHERE valid
