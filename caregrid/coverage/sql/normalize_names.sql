-- uses: name_forms
SELECT raw_name, norm_name, short_name, tight_name FROM name_forms WHERE is_name
