WITH download AS (FROM incident_extract)
{{code_lists}}
