SELECT lab_result_id, patient_id, test_name, numeric_result_value, reference_range_min, reference_range_max
FROM stg_lab_results
WHERE numeric_result_value IS NOT NULL AND reference_range_min IS NOT NULL AND reference_range_max IS NOT NULL
  AND reference_range_max - reference_range_min >= 0
  AND (numeric_result_value > reference_range_max + 0.5 * (reference_range_max - reference_range_min)
       OR numeric_result_value < reference_range_min - 0.5 * (reference_range_max - reference_range_min))
