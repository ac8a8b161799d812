SELECT 'br_7bb30258' AS brand_id, 'Quillomere' AS brand_name
