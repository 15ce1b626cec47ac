"""Column expressions. All but the ``canonical_json`` fallback use Spark built-ins, avoiding Python UDFs."""
