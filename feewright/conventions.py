"""Labels, file names and spreadsheet layouts used by the finance office."""

# Values of the "sent" and "confirmed" flags.
YES = "SIM"
NO = "NAO"

# Sheet names and header-to-column mappings for uploaded workbooks.
VISIT_SHEET = "atendimentos_realizados"
VISIT_HEADERS = {
    "Medico": "payee",
    "Centro": "site",
    "Estudo": "study",
    "Tipo_atendimento": "service_type",
    "Data_de_realizacao": "date_text",
    "PID": "participant_id",
    "Visita_descricao": "visit_label",
    "Valor": "fee",
    "Enviado": "sent",
    "Confirmado": "confirmed",
}
PAYEE_SHEET = "dados_medicos"
PAYEE_HEADERS = {
    "Medico": "payee",
    "CPF": "person_tax_id",
    "Nome_CNPJ": "company_name",
    "CNPJ": "company_tax_id",
}

# Sheets of a statement workbook: name, headers, and the widths of columns A to H.
SUMMARY_SHEET = "Pagar"
SUMMARY_HEADERS = (
    "Medico",
    "Centro",
    "Estudo",
    "Mes de Atendimento",
    "Tipo_atendimento",
    "Valor",
    "Quantidade",
    "Total",
    "Visitas",
    "Participantes",
)
SUMMARY_WIDTHS = (50, 15, 20, 20, 50, 8, 20, 10)
DETAIL_SHEET = "O que está sendo pago"
DETAIL_HEADERS = (
    "",
    "Medico",
    "Centro",
    "Estudo",
    "Tipo_atendimento",
    "Mes de Atendimento",
    "PID",
    "Visita_descricao",
    "Valor",
)
DETAIL_WIDTHS = (50, 15, 20, 20, 35, 8, 20, 50)
FOOTER_LABEL = "Total a pagar:"
LIST_SEPARATOR = ", "

# Overflow sheet for text that exceeds the cell length limit.
OVERFLOW_SHEET = "Continuação"
OVERFLOW_HEADERS = ("Planilha", "Coluna", "Linha", "Texto")
OVERFLOW_WIDTHS = (25, 8, 10, 100)

# Output file names for a payment run.
STATEMENT_PREFIX = "Honorario_medico_"
NOTICE_FILE = "Texto_para_email.txt"
ARCHIVE_FILE = "planilas_pagamento_medico_do_mes.zip"
PART_MARKER = ".parte"

# Payment notice template.
NOTICE_OPENING = (
    "Olá, seguem os pagamentos médicos para esse mês.",
    "Os pagamentos são referentes a atendimento em ensaios clínicos para os médicos:",
    "",
)
NOTICE_LINE = "Medico: %s. Valor a ser pago: R$%s"
NOTICE_CLOSING = ("", "Favor confirmar o recebimento deste e-mail.")
