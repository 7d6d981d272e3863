-- The answer to a row of checked_requests that has been joined to a row of models, or to none.
request_id,
source_month AS model_month,
CASE WHEN NOT is_valid THEN 'invalid' WHEN source_month IS NULL THEN 'no_model' ELSE 'priced' END
    AS status,
CASE WHEN is_valid THEN intercept + coef_distance * planned_miles
    + coef_duration * planned_minutes + coef_haversine * km END AS predicted_fare
