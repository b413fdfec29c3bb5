"""Fixed-asset register: depreciation and cost roll-forward."""
