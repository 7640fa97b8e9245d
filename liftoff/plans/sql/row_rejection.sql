SELECT page_no, pos, api_id, violations FROM flat WHERE len(violations) > 0
