-- uses: product_page_by_region
SELECT * EXCLUDE (region_slicer) FROM product_page_by_region WHERE region_slicer IS NULL
