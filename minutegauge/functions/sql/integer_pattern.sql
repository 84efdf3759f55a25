'\s*[+-]?\d+\s*'
