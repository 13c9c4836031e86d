"""Schema definitions for the raw tables and derived datasets."""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
LEVEL = ByteType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(14, 2)
MONEY_SUM = DecimalType(24, 2)


class SchemaMismatch(ValueError):
    """Raised when a dataset does not match its expected schema."""


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns from names and data types."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def get_column_types(schema: StructType, *names: str) -> dict[str, DataType]:
    """Map the given columns (all by default) to their data types, for use with ``schema_of``."""
    return {name: schema[name].dataType for name in names or schema.names}


def check_schema(
    actual: StructType, expected: StructType, dataset_name: str, exact: bool = False
) -> None:
    """Raise ``SchemaMismatch`` on missing columns, wrong types or, if ``exact``, extra columns."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if exact:
        errors += [
            f"{name} is not declared"
            for name in actual_types
            if name not in expected.names
        ]
    if errors:
        raise SchemaMismatch(f"{dataset_name}: {'; '.join(errors)}")


INVOICES = schema_of(
    numero_comprobante=TEXT,
    ruc_vendedor=LONG,
    id_establecimiento=LONG,
    codigo_establecimiento=TEXT,
    dia=INT,
    mes=INT,
    anio=INT,
    tipo_id_comprador=TEXT,
    id_comprador=TEXT,
    total=MONEY,
    tabla_origen=TEXT,
    recibido_en=TIMESTAMP,
)

CLEAN_INVOICES = schema_of(
    ruc_vendedor=LONG,
    numero_comprobante=TEXT,
    id_establecimiento=LONG,
    fecha=DATE,
    tipo_id_comprador=TEXT,
    id_comprador=TEXT,
    total=MONEY,
    recibido_en=TIMESTAMP,
)

BILLING = schema_of(
    numero_ruc=LONG,
    codigo_establecimiento=LONG,
    id_establecimiento=LONG,
    periodo=TEXT,
    numero_facturas=DOUBLE,
    total_facturas=DOUBLE,
    ticket_promedio=DOUBLE,
)

BILLING_LOADS = schema_of(**get_column_types(BILLING), cargado_en=TIMESTAMP)

REGISTER = schema_of(
    numero_ruc=LONG,
    numero_establecimiento=LONG,
    razon_social=TEXT,
    nombre_fantasia_comercial=TEXT,
    cod_estado_contribuyente=TEXT,
    estado_contribuyente=TEXT,
    cod_estado_establecimiento=TEXT,
    estado_establecimiento=TEXT,
    actividad_economica=TEXT,
    cod_tipo_contribuyente=TEXT,
    tipo_contribuyente=TEXT,
    cod_clase_contribuyente=TEXT,
    clase_contribuyente=TEXT,
    categoria=TEXT,
    obligado_llevar_contabilidad=TEXT,
    agente_retencion=TEXT,
    contribuyente_especial=TEXT,
    identificacion_representante_legal=TEXT,
    direccion_completa=TEXT,
)

CADASTRE = schema_of(
    numero_ruc=LONG,
    cod_estado_contribuyente=TEXT,
    estado_contribuyente=TEXT,
    cod_clase_contribuyente=TEXT,
    clase_contribuyente=TEXT,
    obligado=TEXT,
    cod_tipo_contribuyente=TEXT,
    tipo_contribuyente=TEXT,
    codigo_ciiu=TEXT,
    actividad_economica=TEXT,
    agente_retencion=TEXT,
    especial=TEXT,
)

PAYROLL = schema_of(
    ruc_empleador=LONG,
    cedula_afiliado=TEXT,
    telefono_sucursal=TEXT,
    telefono_afiliado=TEXT,
    email_afiliado=TEXT,
)

BALANCES = schema_of(
    ruc=LONG,
    expediente=LONG,
    anio=INT,
    nombre=TEXT,
    rama_actividad=TEXT,
    descripcion_rama=TEXT,
    ciiu=TEXT,
    cuenta=TEXT,
    cuenta_numero=INT,
    valor=DOUBLE,
)

CONTACTS = schema_of(
    numero_ruc=TEXT,
    direccion_completa=TEXT,
    email=TEXT,
    cedula_representante_legal=TEXT,
    telefono=DOUBLE,
    telefono_representante=DOUBLE,
    email_representante=TEXT,
)

KEY_LISTS = schema_of(valor=TEXT, lista=TEXT)
ACTIVITIES = schema_of(
    actividad_economica=TEXT, tipo_actividad=TEXT, descripcion_corta=TEXT
)
TAXONOMY = schema_of(categoria_principal=TEXT, subcategoria=TEXT)

GENERAL_INFO = schema_of(
    numero_ruc=LONG,
    numero_establecimiento=LONG,
    razon_social=TEXT,
    nombre_fantasia_comercial=TEXT,
    clase_contribuyente=TEXT,
    tipo_contribuyente=TEXT,
    actividad_economica=TEXT,
)

REPRESENTATIVES = schema_of(
    direccion_completa=TEXT, numero_ruc=LONG, cedula_representante_legal=TEXT
)

CONSOLIDATED_BASE = schema_of(
    **get_column_types(GENERAL_INFO),
    id_establecimiento=LONG,
    periodo=TEXT,
    numero_facturas=DOUBLE,
    total_facturas=DOUBLE,
    ticket_promedio=DOUBLE,
    nombre=TEXT,
    descripcion_rama=TEXT,
    valor_balance_2024=DOUBLE,
    cedula_representante_legal=TEXT,
)

PROCESSED_BASE = schema_of(
    id_establecimiento=LONG,
    **get_column_types(GENERAL_INFO),
    cedula_representante_legal=TEXT,
    valor_balance_2024=DOUBLE,
    num_periodos=LONG,
    numero_facturas=DOUBLE,
    ticket_promedio=DOUBLE,
    precision=LEVEL,
    ingreso_estimado=DOUBLE,
)

TAXPAYER_BASE = schema_of(
    numero_ruc=LONG,
    razon_social=TEXT,
    clase_contribuyente=TEXT,
    tipo_contribuyente=TEXT,
    actividad_economica=TEXT,
    cedula_representante_legal=TEXT,
    valor_balance_2024=DOUBLE,
    precision=LEVEL,
    numero_facturas=DOUBLE,
    ingreso_estimado=DOUBLE,
    ticket_promedio=DOUBLE,
    nombre_comercial=TEXT,
    tipo_actividad=TEXT,
    descripcion_corta=TEXT,
)

# Published lead base columns as (name, data type, glossary description).
LEAD_GLOSSARY = (
    ("numero_ruc", LONG, "Número del contribuyente, sin el cero inicial"),
    ("razon_social", TEXT, "Nombre con el que consta en el registro"),
    (
        "nombre_comercial",
        TEXT,
        "Palabras que más se repiten en los rótulos de sus locales",
    ),
    ("clase_contribuyente", TEXT, "Régimen bajo el que tributa"),
    ("tipo_contribuyente", TEXT, "Indica si es una persona o una empresa"),
    ("actividad_economica", TEXT, "A qué se dedica su primer local con facturación"),
    (
        "valor_balance_2024",
        DOUBLE,
        "Dólares de ingreso según sus estados financieros de 2024",
    ),
    (
        "ticket_promedio_2025",
        DOUBLE,
        "Dólares por factura; todos sus locales pesan igual",
    ),
    (
        "ingreso_estimado_2025",
        DOUBLE,
        "Dólares facturados en los meses analizados, ya corregidos",
    ),
    ("tipo_actividad", TEXT, "Grupo comercial al que pertenece la actividad"),
    ("descripcion_corta", TEXT, "Rótulo breve de la actividad"),
)

LEAD_BASE = StructType(
    [
        StructField(name, dtype, metadata={"comment": comment})
        for name, dtype, comment in LEAD_GLOSSARY
    ]
)
CONTACT_PREVIEW = schema_of(numero_ruc=LONG, cedula_representante_legal=TEXT)
