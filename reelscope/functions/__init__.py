"""Column-level helpers: pure ``Column -> Column`` expressions, all JVM-side."""
