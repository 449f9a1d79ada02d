$1 IN ('freeflow', 'heavy', 'congested', 'unknown')
