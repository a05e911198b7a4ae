SELECT ENTITY_NAME, true AS VALID, CAST(NULL AS VARCHAR) AS PROBLEM FROM vault_entities
