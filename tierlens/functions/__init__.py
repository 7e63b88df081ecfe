"""Column expressions: all JVM-side, so they stay inside whole-stage codegen."""
