FROM {{evaluate_checks}} WHERE check_category = 'Missing Data'
