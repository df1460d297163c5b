FROM bronze_check_failures UNION ALL FROM silver_check_failures UNION ALL FROM gold_check_failures
