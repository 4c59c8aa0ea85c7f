SELECT DISTINCT ON (resource, id_kind, identifier) *
FROM provider_response
ORDER BY fetched_gmt DESC, id DESC
