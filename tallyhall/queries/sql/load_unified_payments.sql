SELECT * REPLACE (
    {{present_number number=amount}} AS amount,
    {{present_number number=amount_refunded}} AS amount_refunded,
    {{present_number number=fee}} AS fee,
    {{present_number number=taxes_on_fee}} AS taxes_on_fee,
    {{present_number number=disputed_amount}} AS disputed_amount,
    {{present_number number=application_fee}} AS application_fee)
FROM payments
