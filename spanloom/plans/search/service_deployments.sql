SELECT DISTINCT service_name, resource_attributes['service.version'] AS service_version,
    resource_attributes['deployment.environment'] AS deployment_environment
FROM spans
