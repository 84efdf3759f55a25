'\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'
