"""Helper for checking the output schemas that users of the built-in queries rely on."""


def format_schema(df):
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
