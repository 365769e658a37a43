"""DataFrame operators: containment join, geolocation, ranking, merge, comparison."""
