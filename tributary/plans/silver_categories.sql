-- The category lookup, unchanged.
SELECT ID, CAT, SUBCAT, MAINTENANCE FROM erp_px_g1v2
