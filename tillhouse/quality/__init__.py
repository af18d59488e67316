"""Data quality: the intake gate, declarative rule suites, quarantines, audits and profiles."""
