SELECT file_id, kind, if(json_valid(body), body, NULL)::JSON AS document,
       coalesce(json_type(document) = 'ARRAY'
                AND len(list_filter(json_type(document, '$[*]'), lambda t: t <> 'OBJECT')) = 0,
                false) AS readable
FROM register_files
