-- Each response with the list of its objects, which is null unless the response is good.
SELECT response_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, status_code,
       CASE WHEN json_type(document) = 'ARRAY'
             AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
            THEN json_extract(document, '$[*]') END AS objects
FROM (SELECT *, CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS document FROM api_responses)
