"""Data quality audits for inputs that scoring would silently drop, fan out, default or misparse."""
